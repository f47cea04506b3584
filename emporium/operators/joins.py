"""Join operators with NULL-matching keys and provenance tags.

The marketplace exports enforce no keys, and NULL keys are meant to match
each other (a line without an order id belongs with an order without an id).
All joins here therefore compare keys with ``<=>``.

A full outer join is built as a left outer join plus the right rows whose key
the left side lacks (an anti join against the left side's distinct keys). Both
halves are joins Spark can re-plan at run time: the left join may become a
broadcast join when the right side proves small, and a hot key on the left
(a seller with a large share of lines, or the NULL key) is split across tasks
by adaptive skew handling, which a sort-merge full outer join cannot do. The
distinct-key side of the anti join is aggregated map-side, so hot keys shrink
before they are shuffled. Both halves read the right table through the same
shuffle: they use the same columns of it, divided by the same expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGE_COL = "_merge"
MERGE_TAGS = ("both", "left_only", "right_only")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _distinct_keys(keys: DataFrame, df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """The distinct values of the one column of ``keys``, and the condition that ``key`` of ``df`` is among them.

    NULL is one value. Texts are grouped by the very expressions that Spark compares for
    NULL-matching keys, so the distinct values need no second shuffle to meet ``df``.
    """
    k, own = _q(keys.columns[0]), df[f"`{key}`"]
    if keys.schema[0].dataType == df.schema[key].dataType == T.StringType():
        found = keys.select(F.coalesce(k, F.lit("")).alias("__k"), k.isNull().alias("__none")).distinct()
        return found, (F.coalesce(own, F.lit("")) == found["__k"]) & (own.isNull() == found["__none"])
    found = keys.select(k.alias("__k")).distinct()
    return found, own.eqNullSafe(found["__k"])


def merge(left: DataFrame, right: DataFrame, on: str | None = None, *,
          left_on: str | None = None, right_on: str | None = None,
          how: str = "full", indicator: bool = True,
          left_keys: DataFrame | None = None,
          suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join two tables on one key column, NULL matching NULL.

    ``how`` is ``left`` or ``full``. Every matching pair gives a row, so
    repeated keys multiply rows. When the key has one name on both sides a
    single key column is output in the left position, holding whichever side's
    value is present; otherwise both key columns are kept. Other clashing names
    get ``suffixes``. With ``indicator`` a ``_merge`` column tags each row
    ``both``, ``left_only`` or ``right_only``.

    ``left_keys`` may supply a one-column DataFrame holding every key value of
    the left side (NULL included when present), computed more cheaply than from
    ``left`` itself; it is used only to find the right rows without a partner.
    """
    if how not in ("left", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    lk = left_on or on
    rk = right_on or on
    if lk is None or rk is None:
        raise ValueError("a key column is required")
    shared_key = lk == rk

    right_cols = [c for c in right.columns if not (shared_key and c == rk)]
    clash = set(right_cols) & set(left.columns)
    out_left = {c: (c + suffixes[0] if c in clash else c) for c in left.columns}
    out_right = {c: (c + suffixes[1] if c in clash else c) for c in right_cols}

    tmp = {c: f"__r{i}" for i, c in enumerate(right.columns)}
    r = right.select(*[_q(c).alias(tmp[c]) for c in right.columns],
                     _q(rk).isNull().alias("__rnull"))
    l_types = {f.name: f.dataType for f in left.schema.fields}

    matched = left.join(r, left[f"`{lk}`"].eqNullSafe(r[tmp[rk]]), "left")
    cols = [matched[f"`{c}`"].alias(out_left[c]) for c in left.columns]
    cols += [F.col(tmp[c]).alias(out_right[c]) for c in right_cols]
    if indicator:
        cols.append(F.when(F.col("__rnull").isNull(), F.lit("left_only"))
                    .otherwise(F.lit("both")).alias(MERGE_COL))
    result = matched.select(*cols)
    if how == "left":
        return result

    keys, known = _distinct_keys(left_keys if left_keys is not None else left.select(_q(lk)), r, tmp[rk])
    # An anti join would be planned below the renaming, and shuffle the right table a second time.
    unmatched = r.join(keys.withColumn("__known", F.lit(True)), known, "left").filter(F.col("__known").isNull())
    # With the tag the first half needs __rnull, so this one uses it too.
    right_key = F.when(~F.col("__rnull"), F.col(tmp[rk])) if indicator else F.col(tmp[rk])
    cols = []
    for c in left.columns:
        if shared_key and c == lk:
            cols.append(right_key.cast(l_types[c]).alias(out_left[c]))
        else:
            cols.append(F.lit(None).cast(l_types[c]).alias(out_left[c]))
    cols += [(right_key if c == rk else F.col(tmp[c])).alias(out_right[c]) for c in right_cols]
    if indicator:
        cols.append(F.lit("right_only").alias(MERGE_COL))
    return result.unionByName(unmatched.select(*cols))


def semi_join(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key equals some key of ``other`` (NULL = NULL).

    Each row appears once however many partners it has.
    """
    keys, known = _distinct_keys(other.select(_q(other_key or key)), df, key)
    return df.join(keys, known, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key equals no key of ``other`` (NULL = NULL)."""
    keys, known = _distinct_keys(other.select(_q(other_key or key)), df, key)
    return df.join(keys, known, "left_anti")


def merge_counts(tagged: DataFrame, tag_col: str = MERGE_COL) -> DataFrame:
    """(_merge, n_rows) with all three tags, zeros included, in one aggregation."""
    aggs = [F.count_if(_q(tag_col) == F.lit(t)).alias(t) for t in MERGE_TAGS]
    rows = [F.struct(F.lit(t).alias(MERGE_COL), F.col(t).alias("n_rows")) for t in MERGE_TAGS]
    return tagged.agg(*aggs).select(F.inline(F.array(*rows)))
