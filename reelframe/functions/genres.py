"""Genre lists as the raw catalog holds them: a Python list of dictionaries, written as text."""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def names_in(text: str | None) -> list[str] | None:
    """The texts under 'name' in a list of dictionaries, in order; null if the text is anything else."""
    try:
        found = ast.literal_eval(text.strip())
        names = [entry["name"] for entry in found] if isinstance(found, list) else [None]
    except (AttributeError, KeyError, MemoryError, RecursionError, SyntaxError, TypeError, ValueError):
        return None
    return names if all(isinstance(name, str) for name in names) else None


@F.pandas_udf(T.ArrayType(T.StringType()))
def genre_names(texts: pd.Series) -> pd.Series:
    """``names_in`` for every text; equal texts of a batch are read once."""
    known = {text: names_in(text) for text in texts.unique()}
    return pd.Series([known[text] for text in texts], dtype=object)
