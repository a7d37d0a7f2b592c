"""Name normalization, so that differently formatted names compare equal."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName


def normalize_nfkc(text: ColumnOrName) -> Column:
    """Apply Unicode NFKC. Spark has no built-in, so this uses a UDF: run it on distinct values."""

    @F.pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFKC")

    return normalize(text)


def normal_name(text: ColumnOrName) -> Column:
    """Apply NFKC and remove all spaces, so that comparisons ignore character width and spacing."""
    return F.replace(normalize_nfkc(text), F.lit(" "), F.lit(""))
