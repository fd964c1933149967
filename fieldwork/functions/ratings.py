"""Rating-scale expressions: validity, rescaling to 0..1 and back to stars."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

LOW_STARS = 0.5
HIGH_STARS = 5.0
# The valid star ratings: 0.5 to 5.0 in half-star steps.
STAR_GRID = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_grid(rating: Column | str = "rating") -> Column:
    """True when the rating is one of the half-star values."""
    return _col(rating).isin(*STAR_GRID)


def is_valid(movie: Column | str = "movie_id", rating: Column | str = "rating") -> Column:
    """A usable rating row: movie and rating present and the rating on the half-star grid."""
    return _col(movie).isNotNull() & _col(rating).isNotNull() & on_grid(rating)


def rescale(rating: Column | str = "rating", lo: float = LOW_STARS, hi: float = HIGH_STARS) -> Column:
    """Stars to the model scale: ``(r - lo) / (hi - lo)``. Fixed bounds, no clipping."""
    return (_col(rating) - lo) / (hi - lo)


def unscale(value: Column | str = "value", lo: float = LOW_STARS, hi: float = HIGH_STARS) -> Column:
    """Model scale back to stars: ``v * (hi - lo) + lo``. No clipping."""
    return _col(value) * (hi - lo) + lo


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length double arrays, summed in index order."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def clip01(c: Column | str) -> Column:
    """Bound to [0, 1]; a null stays null."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None)).when(c < 0, 0.0).when(c > 1, 1.0).otherwise(c)
