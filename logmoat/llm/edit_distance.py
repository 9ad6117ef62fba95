"""Approximate sequence matching using Myers' bit-parallel algorithm (1999)."""

from collections.abc import Hashable, Iterable, Sequence


class MyersPattern:
    """A non-empty pattern, preprocessed for approximate matching.

    One column of the edit-distance matrix is encoded as two bit vectors holding its positive and
    negative vertical deltas. Python's arbitrary-precision integers allow any pattern length.
    """

    def __init__(self, symbols: Sequence[Hashable]):
        self.length = len(symbols)
        self._places: dict[Hashable, int] = {}
        for position, symbol in enumerate(symbols):
            self._places[symbol] = self._places.get(symbol, 0) | 1 << position

    def best_match(self, text: Iterable[Hashable]) -> tuple[int, int]:
        """Return the minimum edit distance to any substring and the end of the first such match."""
        all_rows_mask = (1 << self.length) - 1
        last_row_mask = 1 << (self.length - 1)
        vert_pos, vert_neg = all_rows_mask, 0
        distance = self.length
        best = (distance, 0)
        for end, symbol in enumerate(text, 1):
            match_mask = self._places.get(symbol, 0)
            diag_zero = (
                ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
            )
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            if horiz_pos & last_row_mask:
                distance += 1
            elif horiz_neg & last_row_mask:
                distance -= 1
                best = min(best, (distance, end))
            horiz_pos <<= 1
            vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_rows_mask
            vert_neg = horiz_pos & diag_zero & all_rows_mask
        return best
