"""Row rules of trip cleaning, as predicates and as filters.

Each ``*_ok`` function returns the Column that is true for a row that passes
the rule; the cleaning job chains them into one ``rule`` column naming the
first rule a row fails, so the cleaned table, the rejected rows and the audit
all come from the same expressions. The plain filters apply one rule.

A rule whose inputs are null counts as failed: rows are kept only when the
predicate is true, as in SQL ``WHERE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions import derive


def _balanced(conds: Sequence[Column], combine) -> Column:
    # A balanced tree keeps generated code shallow, which compiles much faster
    # than a left-deep chain of the same predicates.
    if len(conds) == 1:
        return conds[0]
    mid = len(conds) // 2
    return combine(_balanced(conds[:mid], combine), _balanced(conds[mid:], combine))


def _all(conds: Sequence[Column]) -> Column:
    return _balanced(list(conds), lambda a, b: a & b) if conds else F.lit(True)


def _any(conds: Sequence[Column]) -> Column:
    return _balanced(list(conds), lambda a, b: a | b) if conds else F.lit(False)


def any_true(conds: Sequence[Column]) -> Column:
    """OR of the predicates, as a balanced tree."""
    return _any(conds)


def no_missing_ok(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """No column is null, and no floating-point column is NaN."""
    return ~_any_missing(df, exclude)


def _any_missing(df: DataFrame, exclude: Sequence[str]) -> Column:
    return _any(
        [
            derive.is_missing(field.name, field.dataType.simpleString())
            for field in df.schema.fields
            if field.name not in exclude
        ]
    )


def drop_nulls(df: DataFrame) -> DataFrame:
    """Rows without a null or NaN in any column."""
    return df.where(no_missing_ok(df))


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows with a null in at least one column; NaN does not count."""
    return df.where(_any([F.col(c).isNull() for c in df.columns]))


def zone_ids(zones: DataFrame, id_column: str = "LocationID") -> DataFrame:
    """Distinct non-null zone ids of a lookup, as a one-column frame ``_zone_id``."""
    return zones.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("_zone_id")).distinct()


# Most lookup ids tested with an in-set predicate; a larger lookup is joined instead.
MAX_INLINE_IDS = 100_000


def known_zones(df: DataFrame, zones: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, Column]:
    """Predicate that every listed zone column holds a lookup id.

    The lookup's distinct ids are fetched once (their number is checked) and
    tested as an in-set predicate, which stays inside the scan's code
    generation and needs no join. A lookup above ``MAX_INLINE_IDS`` ids is
    attached by left joins instead.
    """
    ids = zone_ids(zones)
    rows = ids.limit(MAX_INLINE_IDS + 1).collect()
    if len(rows) <= MAX_INLINE_IDS:
        values = [r[0] for r in rows]
        return df, _all([F.col(c).isin(values) for c in columns])
    return flag_known_zones(df, ids, columns, broadcast_ids=False)


def flag_known_zones(
    df: DataFrame, ids: DataFrame, columns: Sequence[str], broadcast_ids: bool = True
) -> tuple[DataFrame, Column]:
    """Attach one flag per zone column telling whether the id is in ``ids``.

    ``ids`` must hold distinct values (see ``zone_ids``) so that the left
    joins never multiply trip rows. Returns the frame and the predicate that
    all flags are set.
    """
    out = df
    flags = []
    for i, name in enumerate(columns):
        flag = f"_known_{i}"
        side = ids.select(F.col("_zone_id").alias(f"_zid_{i}"), F.lit(True).alias(flag))
        if broadcast_ids:
            side = F.broadcast(side)
        out = out.join(side, F.col(name) == F.col(f"_zid_{i}"), "left").drop(f"_zid_{i}")
        flags.append(F.coalesce(F.col(flag), F.lit(False)))
    return out, _all(flags)


def filter_valid_zones(df: DataFrame, zones: DataFrame, columns: Sequence[str] = ("PULocationID", "DOLocationID")) -> DataFrame:
    """Keep rows whose zone ids are all lookup ids (broadcast semi-joins)."""
    ids = F.broadcast(zone_ids(zones))
    out = df
    for name in columns:
        out = out.join(ids, F.col(name) == F.col("_zone_id"), "left_semi")
    return out


MONTH_START = "_month_start"
MONTH_END = "_month_end"


def with_month_bounds(df: DataFrame, month: str = "month") -> DataFrame:
    """Add the first instant of the row's month and of the next month, computed once per row."""
    return df.withColumns({MONTH_START: derive.month_start(month), MONTH_END: derive.next_month_start(month)})


def time_range_ok(timestamps: Sequence[str]) -> Column:
    """Every timestamp lies in [month start, next month start); needs ``with_month_bounds``.

    Spark doesn't merge ``forall`` into the generated loop over the rows. With all rules inside, that loop
    would be longer than the 8000 bytes up to which the JVM compiles a method, and run several times slower.
    """
    start, end = F.col(MONTH_START), F.col(MONTH_END)
    return F.forall(F.array(*timestamps), lambda t: (t >= start) & (t < end))


def filter_time_range(df: DataFrame, timestamps: Sequence[str], month: str = "month") -> DataFrame:
    """Keep rows whose timestamps all lie inside the row's month (half-open)."""
    return with_month_bounds(df, month).where(time_range_ok(timestamps)).drop(MONTH_START, MONTH_END)


def non_negative_ok(columns: Sequence[str]) -> Column:
    return _all([F.col(c) >= 0 for c in columns])


def filter_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(non_negative_ok(columns))


def positive_ok(columns: Sequence[str]) -> Column:
    return _all([F.col(c) > 0 for c in columns])


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(positive_ok(columns))


def below_cap_ok(column: str, cap: float) -> Column:
    """Strictly below the cap: the cap itself is rejected."""
    return F.col(column) < F.lit(cap)


def filter_below_cap(df: DataFrame, column: str, cap: float) -> DataFrame:
    return df.where(below_cap_ok(column, cap))


def allowed_codes_ok(column: str, codes: Sequence[int | str]) -> Column:
    return F.col(column).isin(list(codes))


def filter_allowed_codes(df: DataFrame, column: str, codes: Sequence[int | str]) -> DataFrame:
    """Keep rows whose code is in an allow-list (vendor, rate code, payment type, licensee)."""
    return df.where(allowed_codes_ok(column, codes))


def within_bounds_ok(column: str, lower: Column | float, upper: Column | float) -> Column:
    """lower <= value <= upper, both ends included."""
    return F.col(column).between(lower, upper)


def filter_within_bounds(df: DataFrame, column: str, lower: float, upper: float) -> DataFrame:
    return df.where(within_bounds_ok(column, lower, upper))


def filter_outside_bounds(df: DataFrame, column: str, lower: float, upper: float) -> DataFrame:
    """Rows strictly outside [lower, upper]; nulls are neither inside nor outside."""
    return df.where(~within_bounds_ok(column, lower, upper))


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate is not true, or null when all pass."""
    out = None
    for name, ok in rules:
        failed = ~F.coalesce(ok, F.lit(False))
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out if out is not None else F.lit(None).cast("string")
