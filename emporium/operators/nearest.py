"""The nearest points of a group, for many points at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Points of a group that one task looks up; groups with more are split.
BLOCK_POINTS = 4096


def _on_sphere(lat: pd.Series, lng: pd.Series) -> np.ndarray:
    a, b = np.radians(lat.to_numpy()), np.radians(lng.to_numpy())
    return np.stack([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)])


def with_nearest(points: DataFrame, places: DataFrame, group: str, k: int = 1) -> DataFrame:
    """``points`` beside the ``k`` nearest ``places`` of the same group.

    ``points`` has the group, lat, lng and other columns; ``places`` the group, to_lat, to_lng
    and others. Every place is considered. Places as near as the k-th but for rounding are
    returned too, so that the caller's own distance decides. A group's points are cut
    into blocks that are looked up side by side; each block gets all places of its group.
    """
    sizes = points.groupBy(F.col(group).alias("__group")).agg(F.ceil(F.count("*") / BLOCK_POINTS).cast("int").alias("__blocks"))
    own = F.col(group) == F.col("__group")
    columns, to_columns = points.columns, [c for c in places.columns if c != group]
    # New names for the columns of both sides, which may come from one table.
    cut = points.join(sizes, own).select(*[F.col(c).alias(c) for c in columns],
                                         F.pmod(F.xxhash64("lat", "lng"), "__blocks").cast("int").alias("__block"))
    spread = places.join(sizes, own).select(*[F.col(c).alias(c) for c in places.columns],
                                            F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)).alias("__block"))
    schema = T.StructType([*points.schema.fields, *[places.schema[c] for c in to_columns]])

    def look_up(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        asked, known = asked[columns], known[to_columns]
        to, at = _on_sphere(known["to_lat"], known["to_lng"]), _on_sphere(asked["lat"], asked["lng"])
        rows, found, most = [np.empty(0, int)], [np.empty(0, int)], min(k, len(known)) - 1
        for first in range(0, len(asked) if len(known) else 0, 256):
            apart = sum((p[first:first + 256, None] - t) ** 2 for p, t in zip(at, to))
            limit = np.partition(apart, most, axis=1)[:, most:most + 1]
            row, place = np.nonzero(apart <= limit * (1 + 1e-6) + 1e-15)
            rows.append(row + first), found.append(place)
        return pd.concat([asked.iloc[np.concatenate(rows)].reset_index(drop=True),
                          known.iloc[np.concatenate(found)].reset_index(drop=True)], axis=1)

    return cut.groupBy(group, "__block").cogroup(spread.groupBy(group, "__block")).applyInPandas(look_up, schema)
