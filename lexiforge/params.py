"""Thresholds of the word test and the block size."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Defaults of the blocked job: longest word 8 characters, at least 12
# occurrences, cohesion at least 60, freedom above 1.5, blocks of about
# 4,444,444 raw bytes.
DEFAULT_MAX_LEN = 8
DEFAULT_MIN_COUNT = 12
DEFAULT_MIN_COHESION = 60.0
DEFAULT_MIN_FREEDOM = 1.5
DEFAULT_BLOCK_BYTES = 4_444_444


@dataclass(frozen=True)
class WordParams:
    """Parameters of the word test.

    A gram ``w`` is a word of a text when ``2 <= len(w) <= max_len``,
    ``freq >= min_count``, ``cohesion >= min_cohesion`` and
    ``min(left_entropy, right_entropy) > min_freedom`` (strict).
    ``block_bytes`` sets the size of the blocks that scope every statistic
    in the blocked job, and the tile size of the whole-corpus job.
    """

    max_len: int = DEFAULT_MAX_LEN
    min_count: int = DEFAULT_MIN_COUNT
    min_cohesion: float = DEFAULT_MIN_COHESION
    min_freedom: float = DEFAULT_MIN_FREEDOM
    block_bytes: int = DEFAULT_BLOCK_BYTES

    def __post_init__(self) -> None:
        if int(self.max_len) != self.max_len or self.max_len < 2:
            raise ValueError(f"max_len must be an integer >= 2, got {self.max_len}")
        if int(self.min_count) != self.min_count or self.min_count < 1:
            raise ValueError(f"min_count must be an integer >= 1, got {self.min_count}")
        if int(self.block_bytes) != self.block_bytes or self.block_bytes < 1:
            raise ValueError(f"block_bytes must be an integer >= 1, got {self.block_bytes}")

    def with_(self, **changes) -> "WordParams":
        return replace(self, **changes)


# The single-machine draft's settings: words up to 6 characters, at least 4
# occurrences, cohesion at least 40, freedom above 1.9.
DRAFT_PARAMS = WordParams(max_len=6, min_count=4, min_cohesion=40.0, min_freedom=1.9)
