"""One entry for each artist, whatever the spelling of the name."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.rounding import minutes

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ACCENTS = re.compile("[̀-ͯ]")


def folded_name(name: str | None) -> str | None:
    """A name without its accents, invisible characters, case and extra white space."""
    if name is None:
        return None
    plain = _ACCENTS.sub("", unicodedata.normalize("NFKD", name))
    visible = "".join(c for c in plain if unicodedata.category(c) != "Cf")
    return " ".join(visible.casefold().split())


def artist_catalogue(aggregates: DataFrame) -> DataFrame:
    """Artists whose names differ only in case, spacing or accents as one row.

    ``aggregates`` has one row for each spelling (``artist_name, plays,
    total_ms, _first``), so each is folded once. Returns ``artist`` (the most
    played spelling, ties to the one met first), all ``spellings`` in that order,
    ``plays`` and ``total_minutes``. A missing name is an artist of its own.
    """

    def fold(names: pd.Series) -> pd.Series:
        return names.map(folded_name)

    folded = F.pandas_udf(fold, "string")(F.col("artist_name"))
    order = F.struct((-F.col("plays")).alias("plays"), "_first", "artist_name")
    merged = (
        aggregates.withColumn("folded", folded)
        .groupBy("folded")
        .agg(
            F.sort_array(F.collect_list(order)).alias("ordered"),
            F.sum("plays").cast("bigint").alias("plays"),
            minutes(F.sum(F.col("total_ms").cast("decimal(38,0)"))).alias("total_minutes"),
        )
    )
    spellings = F.transform("ordered", lambda x: x["artist_name"])
    return merged.select(F.get(spellings, F.lit(0)).alias("artist"), spellings.alias("spellings"), "plays", "total_minutes")
