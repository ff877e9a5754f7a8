"""Pre-tokenization patterns and reserved tokens (Java regex syntax)."""

from __future__ import annotations

import re

# White space for segmentation: tab to carriage return, NEL and Unicode
# separators.  A bare \s is avoided because its meaning differs by engine.
WS = r"\t-\r\x{85}\p{Z}"

# Pieces, tried in order at each position: lower-case contractions, an
# optional space and a letter run, an optional space and a run of other
# non-space symbols with trailing line breaks, white space ending in line
# breaks, and any other white-space run.
PIECE = (
    r"'(?:[stmd]|re|ve|ll)"
    r"| ?\p{L}+"
    r"| ?[^" + WS + r"\p{L}]+[\r\n]*"
    r"|[" + WS + r"]*[\r\n]+"
    r"|[" + WS + r"]+"
)

# Digit isolation: every numeric character alone, other runs kept whole.
DIGIT = r"\p{N}|\P{N}+"

# The seven reserved tokens, ids 0-6 in this order.
SPECIAL_TOKENS = (
    "<|endoftext|>",
    "<|pad|>",
    "<|unk|>",
    "<think>",
    "</think>",
    "<scratchpad>",
    "<verify>",
)

# Marker strings an audit looks for: the reserved tokens plus two closing
# tags that are deliberately not reserved.
AUDIT_MARKERS = SPECIAL_TOKENS + ("</verify>", "</scratchpad>")

EOS_ID = 0
PAD_ID = 1
UNK_ID = 2


def literal_alternation(strings) -> str:
    """Java regex matching any of ``strings`` literally, longest first, so
    the longest string starting at a position wins."""
    ordered = sorted(set(strings), key=lambda s: (-len(s), s))
    return "|".join(r"\Q" + s + r"\E" for s in ordered)


def python_literal_alternation(strings) -> str:
    ordered = sorted(set(strings), key=lambda s: (-len(s), s))
    return "|".join(re.escape(s) for s in ordered)
