"""Encoders and scalers with a separate fit and transform.

``fit`` runs one aggregate over the (training) rows and keeps only small
parameters: a vocabulary or a few numbers per column. ``transform`` is a
pure column projection, so a fitted encoder also works on a streaming
DataFrame and on rows it never saw.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.columns import quoted
from lodestar.functions.quantiles import column_percentiles
from lodestar.operators.profile import is_numeric, rows_of


def two_valued_text_columns(df: DataFrame, cols: list[str] | None = None) -> list[str]:
    """Text columns with exactly two distinct non-null values."""
    cols = cols if cols is not None else [f.name for f in df.schema.fields
                                          if isinstance(f.dataType, T.StringType)]
    if not cols:
        return []
    row = df.agg(*[F.count_distinct(quoted(c)).alias(f"d{i}") for i, c in enumerate(cols)]).first()
    return [c for i, c in enumerate(cols) if row[f"d{i}"] == 2]


def sorted_levels(df: DataFrame, cols: list[str]) -> dict[str, list]:
    """Distinct non-null values per column in ascending order (numbers
    numerically). Callers pass low-cardinality columns only (categorical by
    role, or merged by ``RareEncoder``), so the vocabulary, which is the
    fitted state, stays small."""
    if not cols:
        return {}
    row = df.agg(*[F.array_sort(F.collect_set(quoted(c))).alias(f"v{i}") for i, c in enumerate(cols)]).first()
    return {c: list(row[f"v{i}"]) for i, c in enumerate(cols)}


@dataclass
class LabelEncoder:
    """0/1 codes in ascending value order; nulls stay null."""
    mapping: dict[str, list] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str]) -> "LabelEncoder":
        return cls(sorted_levels(df, cols))

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, levels in self.mapping.items():
            e = F.lit(None).cast("int")
            for code, level in reversed(list(enumerate(levels))):
                e = F.when(quoted(c) == F.lit(level), F.lit(code)).otherwise(e)
            exprs[c] = e
        return df.withColumns(exprs)

    def inverse(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, levels in self.mapping.items():
            arr = F.array(*[F.lit(v) for v in levels])
            exprs[c] = F.when(quoted(c).isNotNull(), F.element_at(arr, quoted(c) + 1))
        return df.withColumns(exprs)

    def table(self, spark) -> DataFrame:
        """The value-to-code mapping as a side table, for decoding."""
        rows = [(c, str(v), i) for c, levels in self.mapping.items() for i, v in enumerate(levels)]
        return spark.createDataFrame(rows, "column string, value string, code int")


def level_name(col: str, level) -> str:
    """``col_level`` with characters other than letters, digits and '_'
    replaced by '_', so the name is a plain identifier."""
    return re.sub(r"[^0-9A-Za-z_]", "_", f"{col}_{level}")


@dataclass
class OneHotEncoder:
    """One 0/1 column per level (``col_level``), the first level dropped by
    default; a null gives 0 in every column; source columns are dropped."""
    levels: dict[str, list] = field(default_factory=dict)
    drop_first: bool = True

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str], drop_first: bool = True) -> "OneHotEncoder":
        return cls(sorted_levels(df, cols), drop_first)

    def output_columns(self) -> list[str]:
        out = []
        for c, levels in self.levels.items():
            kept = levels[1:] if self.drop_first else levels
            out += [level_name(c, v) for v in kept]
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, levels in self.levels.items():
            kept = levels[1:] if self.drop_first else levels
            for v in kept:
                exprs[level_name(c, v)] = F.coalesce((quoted(c) == F.lit(v)).cast("int"), F.lit(0))
        return df.withColumns(exprs).drop(*self.levels.keys())


@dataclass
class RareEncoder:
    """Text levels with a share of rows strictly below ``rare_perc`` become
    'Rare'; nulls stay null. At most ``1 / rare_perc`` levels per column can
    be frequent, so the fitted vocabulary is bounded."""
    frequent: dict[str, list] = field(default_factory=dict)
    label: str = "Rare"

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str], rare_perc: float = 0.01) -> "RareEncoder":
        total = df.count()
        structs = [F.struct(F.lit(c).alias("column"), quoted(c).alias("value")) for c in cols]
        if not cols or total == 0:
            return cls({c: [] for c in cols})
        counts = (df.select(rows_of(structs)).select("r.*").filter(F.col("value").isNotNull())
                    .groupBy("column", "value").count()
                    .filter(F.col("count") >= F.lit(rare_perc * total)))
        frequent = {c: [] for c in cols}
        for r in counts.collect():
            frequent[r["column"]].append(r["value"])
        return cls(frequent)

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, keep in self.frequent.items():
            ok = quoted(c).isin(*keep) if keep else F.lit(False)
            exprs[c] = F.when(quoted(c).isNull() | ok, quoted(c)).otherwise(F.lit(self.label))
        return df.withColumns(exprs)


def near_constant_columns(df: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Two-valued columns (any type) where one value covers under
    ``threshold`` of all rows; reports the rarer value and its share."""
    total = df.count()
    structs = [F.struct(F.lit(c).alias("column"), quoted(c).cast("string").alias("value"))
               for c in df.columns]
    counts = (df.select(rows_of(structs)).select("r.*").filter(F.col("value").isNotNull())
                .groupBy("column", "value").count())
    # Order inside each column: the rarer value first, ties to the smaller text.
    per_col = counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("levels"),
        F.min(F.struct("count", "value")).alias("rare"))
    return (per_col.filter((F.col("levels") == 2) & (F.col("rare.count") < F.lit(threshold * total)))
                   .select("column", F.col("rare.value").alias("rare_value"),
                           (F.col("rare.count") / F.lit(float(total))).alias("ratio")))


@dataclass
class StandardScaler:
    """``(x - mean) / std`` with the population std; a constant column maps to 0."""
    params: dict[str, tuple] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str]) -> "StandardScaler":
        row = df.agg(*[e for i, c in enumerate(cols) for e in (
            F.avg(quoted(c)).alias(f"m{i}"), F.stddev_pop(quoted(c)).alias(f"s{i}"),
            (F.min(quoted(c)) == F.max(quoted(c))).alias(f"k{i}"))]).first()
        return cls({c: (row[f"m{i}"], row[f"s{i}"], bool(row[f"k{i}"])) for i, c in enumerate(cols)})

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, (m, s, const) in self.params.items():
            x = quoted(c).cast("double")
            exprs[c] = (F.when(x.isNotNull(), F.lit(0.0)) if const or not s
                        else (x - F.lit(m)) / F.lit(s))
        return df.withColumns(exprs)

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: quoted(c) * F.lit(s or 0.0) + F.lit(m)
                               for c, (m, s, const) in self.params.items()})


@dataclass
class RobustScaler:
    """``(x - median) / (q75 - q25)``; the divisor is 1 when the IQR is 0."""
    params: dict[str, tuple] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str]) -> "RobustScaler":
        qs = column_percentiles(df, cols, [0.25, 0.5, 0.75])
        return cls({c: (v[1], (v[2] - v[0]) if v[0] is not None and v[2] != v[0] else 1.0)
                    for c, v in qs.items()})

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: (quoted(c).cast("double") - F.lit(med)) / F.lit(iqr)
                               for c, (med, iqr) in self.params.items()})


@dataclass
class MinMaxScaler:
    """``lo + (x - min) / (max - min) * (hi - lo)``; a constant maps to ``lo``."""
    params: dict[str, tuple] = field(default_factory=dict)
    lo: float = 0.0
    hi: float = 1.0

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str], lo: float = 0.0, hi: float = 1.0) -> "MinMaxScaler":
        row = df.agg(*[e for i, c in enumerate(cols) for e in (
            F.min(quoted(c)).alias(f"a{i}"), F.max(quoted(c)).alias(f"b{i}"))]).first()
        return cls({c: (row[f"a{i}"], row[f"b{i}"]) for i, c in enumerate(cols)}, lo, hi)

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, (mn, mx) in self.params.items():
            x = quoted(c).cast("double")
            if mn is None or mn == mx:
                exprs[c] = F.when(x.isNotNull(), F.lit(self.lo))
            else:
                exprs[c] = F.lit(self.lo) + (x - F.lit(float(mn))) / F.lit(float(mx - mn)) * F.lit(self.hi - self.lo)
        return df.withColumns(exprs)

    def inverse(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, (mn, mx) in self.params.items():
            span = float(mx - mn) if mn is not None else 0.0
            exprs[c] = F.lit(float(mn or 0.0)) + (quoted(c) - F.lit(self.lo)) / F.lit(self.hi - self.lo) * F.lit(span)
        return df.withColumns(exprs)


def numeric_only(df: DataFrame, cols: list[str]) -> list[str]:
    return [c for c in cols if is_numeric(df.schema[c].dataType)]
