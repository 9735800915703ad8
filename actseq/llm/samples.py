"""Bounded training samples."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, rows: int, longest: int, text_col: str = "text") -> pd.DataFrame:
    """About ``rows`` rows of ``df`` chosen by a hash of ``key``, on the driver.

    The choice does not depend on how the table is partitioned. Rows whose text has more
    than ``longest`` characters are not sampled, so that the sample's size is bounded by
    rows times ``longest``.
    """
    df = df.where(F.length(text_col) <= longest)
    total = df.count()
    share = 1.0 if total <= rows else rows / total
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30)) < int(share * (1 << 30))
    return df.where(chosen).toPandas().sort_values(key, kind="stable", ignore_index=True)
