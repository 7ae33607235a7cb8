"""A sentence that the tests share."""

PROSE = "The quick brown fox jumps over the lazy dog near the old stone bridge by the river"
