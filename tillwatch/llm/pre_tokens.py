"""Pre-tokenization: split texts into the pre-tokens within which BPE merges are applied.

Which characters match as letters and digits depends on the regex engine's Unicode version. The
tiktoken library uses Unicode 16, so newer characters are treated as plain symbols here too.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import regex

from tillwatch.llm.texts import to_string_array

# Code points of the letters and digits added in Unicode 17 and 18.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = re.compile(
    re.sub(
        r"\s*(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        f"[{_NEWER_UNICODE_RANGES}]",
    )
)

_PLACEHOLDER_CHAR = "\N{REPLACEMENT CHARACTER}"


def pre_tokenize(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, np.ndarray, list[int]]:
    """Return the distinct pre-tokens, the texts as flattened indices into them, and text offsets."""
    split = partial(regex.compile(pattern).findall, concurrent=False)
    dictionary, indices, offsets = _dictionary_encode(texts, split)
    # Newer Unicode characters are rare, so check for them only in the distinct pre-tokens.
    if _NEWER_UNICODE_PATTERN.search("".join(dictionary)):
        dictionary, indices, offsets = _dictionary_encode(
            texts, partial(_split_with_placeholders, pattern)
        )
    return pa.array(map(str.encode, dictionary), pa.binary()), indices, offsets


def _dictionary_encode(
    texts: pa.Array, split: Callable[[str], list[str]]
) -> tuple[list[str], np.ndarray, list[int]]:
    token_to_index = defaultdict(count().__next__)
    indices = array("i")
    offsets = [0]
    for text in to_string_array(texts):
        indices.extend(map(token_to_index.__getitem__, split(text.as_py())))
        offsets.append(len(indices))
    return list(token_to_index), np.frombuffer(indices, np.int32), offsets


def _split_with_placeholders(pattern: str, text: str) -> list[str]:
    """Match on a copy with newer Unicode characters masked, then slice the original text."""
    matches = regex.finditer(
        pattern, _NEWER_UNICODE_PATTERN.sub(_PLACEHOLDER_CHAR, text)
    )
    return [text[match.start() : match.end()] for match in matches]
