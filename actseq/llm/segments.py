"""Encoding texts through their distinct segments.

A tokenizer that never joins text across certain places gives the same ids for a whole
text as for its segments one after another. Words repeat, so each worker encodes a
segment once and then only copies its ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

#: Approximate bytes of cached segments at which a worker starts afresh.
HELD = 96 << 20
#: The characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white space before it.
SPACED_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class SegmentEncoder(dict):
    """Ids of distinct segments as little-endian uint32 bytes, encoded when first met.

    ``segment`` matches the segments of a text one after another, without gaps.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], segment: re.Pattern):
        self.encode, self.segment, self.held = encode, segment, 0

    def __missing__(self, text: str) -> bytes:
        ids = self[text] = array("I", self.encode(text)).tobytes()
        self.held += 200 + len(text) + len(ids)
        return ids

    def text_ids(self, text: str) -> bytes:
        if self.held > HELD:
            self.clear()
            self.held = 0
        return b"".join(map(self.__getitem__, self.segment.findall(text)))


#: Letters of western European languages; composing leaves them as they are.
_LETTERS = "".join(c for c in map(chr, (*range(65, 123), *range(192, 256))) if c.isalpha())
_PLAIN = re.compile(f"([ \n]?)([{_LETTERS}]+)([!-/:-@[-`{{-~]*)")


@lru_cache(maxsize=4)
def word_encoder(path: str) -> SegmentEncoder:
    """The encoder of a byte-level tokenizers file whose words never end in white space.

    Kept by each worker between tasks. Strings of special tokens count as these tokens,
    and none is added. A word of plain letters goes straight to the merge model, which
    takes a third of the time of the steps before it.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenize = tokenizer.model.tokenize

    def words(text: str) -> list[str]:
        normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    @lru_cache(maxsize=10_000)
    def whole(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    spelled = {ord(c): words(c)[0] for c in _LETTERS}
    blank = words(" a")[0].removesuffix("a")
    if words(f" {_LETTERS}.,") != [blank + _LETTERS.translate(spelled), ".,"]:
        raise ValueError("the tokenizer does not keep words of plain letters whole")

    def encode(text: str) -> Sequence[int]:
        if not (plain := _PLAIN.fullmatch(text)):
            return tokenizer.encode(text, add_special_tokens=False).ids
        lead, word, marks = plain.groups()
        word = word.translate(spelled)
        ids = [t.id for t in tokenize(blank + word if lead == " " else word)]
        if marks:
            ids += whole(marks)
        return whole(lead) + ids if lead == "\n" else ids

    return SegmentEncoder(encode, SPACED_WORD)
