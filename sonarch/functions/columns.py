"""Scalar column helpers.

Everything here is a composition of built-in expressions, so it runs inside
the JVM and mostly inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_json(body) -> Column:
    """True when the whole text is one JSON value; null, malformed or trailing text gives false.

    The text becomes a field of an object with a second field behind it.  Only
    if the text is a complete value is that object valid with exactly these two
    fields.  A key that occurs twice inside the text does no harm.
    """
    wrapped = F.concat(F.lit('{"b":'), _col(body), F.lit(',"end of the wrapped text":1}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    ended = F.from_json(wrapped, "b string, `end of the wrapped text` int", strict).getField("end of the wrapped text") == 1
    return F.coalesce(ended & (F.size(F.json_object_keys(wrapped)) == 2), F.lit(False))


def middle_image_url(images) -> Column:
    """URL of the image at 0-based index floor(n / 2); null for an empty or null list."""
    imgs = _col(images)
    return F.get(imgs, F.floor(F.size(imgs) / 2).cast("int")).getField("url")


def release_year(release_date) -> Column:
    """Integer year of a partial date ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD``.

    The text before the first '-' covers every precision, including ``year``
    where the whole string is the year.
    """
    return F.substring_index(_col(release_date), "-", 1).try_cast("int")


def rank_status(new_rank, old_rank, labels: str = "rank") -> Column:
    """Movement label of one chart row.

    ``labels="rank"``: new minus old rank above 0 is ``up``, below 0
    ``down``, equal ``still``; a missing side is ``new``.
    ``labels='chart'``: a lower (better) new rank is ``up``, a higher one
    ``down``; a row that left (no new rank) is ``out``; an entrant ``new``.
    """
    new, old = _col(new_rank), _col(old_rank)
    diff = new - old
    if labels == "rank":
        return (
            F.when(diff > 0, "up").when(diff < 0, "down").when(diff == 0, "still").otherwise("new")
        )
    if labels == "chart":
        return (
            F.when(new.isNull() & old.isNotNull(), "out")
            .when(diff < 0, "up")
            .when(diff > 0, "down")
            .when(diff == 0, "still")
            .otherwise("new")
        )
    raise ValueError(f"unknown labels: {labels}")


def _as_double(x: Column) -> Column:
    return x.cast("double")


def dot(a, b) -> Column:
    """Dot product of two numeric arrays, in double, summed left to right."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: _as_double(x) * _as_double(y)), F.lit(0.0), lambda acc, v: acc + v
    )


def squared_l2(a, b) -> Column:
    """Sum of squared element differences, in double, with no square root."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: (_as_double(x) - _as_double(y)) * (_as_double(x) - _as_double(y))),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def l2_norm(a) -> Column:
    """Euclidean norm of a numeric array, in double."""
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + _as_double(x) * _as_double(x)))


def cosine(a, b, norm_a=None, norm_b=None) -> Column:
    """dot(a, b) / (|a| |b|); 0.0 when either norm is zero.

    Precomputed norms can be passed so that a join does not recompute them.
    """
    na = l2_norm(a) if norm_a is None else _col(norm_a)
    nb = l2_norm(b) if norm_b is None else _col(norm_b)
    denom = na * nb
    return F.when(denom == 0, F.lit(0.0)).otherwise(dot(a, b) / denom)


def row_minmax(values) -> Column:
    """Scale an array within itself: (x - min) / (max - min); zeros when constant."""
    arr = _col(values)
    lo = F.array_min(arr).cast("double")
    hi = F.array_max(arr).cast("double")
    return F.when(
        hi == lo, F.transform(arr, lambda x: F.lit(0.0))
    ).otherwise(F.transform(arr, lambda x: (_as_double(x) - lo) / (hi - lo)))


def all_finite(values) -> Column:
    """True when every element is a finite number."""
    return F.forall(
        _col(values),
        lambda x: ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))),
    )


def portable_hash(seed, key) -> Column:
    """Seeded hash that SQL engines other than Spark can repeat.

    The first 15 hex digits of md5('<seed>:<key>') read as a 60-bit integer,
    so it is uniform on [0, 2^60).
    """
    text = F.concat(F.lit(str(seed)), F.lit(":"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


HASH_SPACE = float(1 << 60)


def finite(value) -> Column:
    """The value as double, null unless it is a finite number (NaN sorts above infinity, so one comparison rules out both)."""
    x = _col(value).cast("double")
    return F.when(F.abs(x) < F.lit(float("inf")), x)
