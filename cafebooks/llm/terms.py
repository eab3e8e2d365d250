"""Terms of many texts at once, with Arrow's string kernels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII characters other than letters and digits end a term.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a string column without nulls, A-Z lower-cased, one text after
    the other, and the bounds of each text in them."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=_BREAKS)
    words = pc.list_flatten(lists)
    full = pc.not_equal(words, "")  # a text that begins or ends with a break
    ends = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return words.filter(full), ends[lists.offsets.to_numpy()]
