"""Access to the raw extracts of one migration run.

`Extracts(spark, root)` reads `<root>/<table>.parquet` with the declared schema.
DataFrames are cached per name inside one object only as plan fragments (no
`persist`), so a job that reads a table twice still lets Catalyst prune
columns and push filters for each use, and identical exchanges are reused.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.sources.schemas import SCHEMAS


# Writes what the function builds under a name, unless that was done before, and reads it back.
Keep = Callable[[str, Callable[[], DataFrame]], DataFrame]


class Extracts:
    """The twelve raw tables of a donor-database extract under one folder.

    A run of many jobs gives each of them its own `Extracts` in place of the folder. With `keep`, it
    builds the tables that several jobs start from only once; see `shared`.
    """

    def __init__(self, spark: SparkSession, root: str | Extracts, fmt: str = "parquet", keep: Keep | None = None):
        self.spark = spark
        self._frames: dict[str, DataFrame] = {}
        if isinstance(root, Extracts):
            self.root, self.fmt, self._keep = root.root, root.fmt, root._keep
            self._frames |= root._frames
        else:
            self.root, self.fmt, self._keep = root.rstrip("/"), fmt, keep

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def raw(self, name: str) -> DataFrame:
        """The table as stored: every row, declared schema, no cleaning."""
        if name not in self._frames:
            reader = self.spark.read.schema(SCHEMAS[name])
            self._frames[name] = reader.format(self.fmt).load(self.path(name))
        return self._frames[name]

    def replaced(self, name: str, df: DataFrame) -> Extracts:
        """The same extract with one table taken from `df` (for example a table built up from a stream)."""
        other = Extracts(self.spark, self.root, self.fmt)
        other._frames = dict(self._frames)
        other._frames[name] = df.select(*SCHEMAS[name].fieldNames())
        return other

    def shared(
        self, name: str, build: Callable[..., DataFrame], needed: Sequence[str] = (), every: Sequence[str] = ()
    ) -> DataFrame:
        """A table that several jobs start from, with the `needed` columns at least.

        `build` takes the columns to build it with. A job on its own builds it with those it needs; a run
        that keeps shared tables builds it once with `every` column that one of its jobs needs.
        """
        if self._keep is None or not set(needed) <= set(every):
            return build(*needed)
        return self._keep(name, lambda: build(*every))

    def distinct(self, name: str, *cols: str) -> DataFrame:
        """Exact repeats once.

        With `cols` the projection is taken first; callers include the table's
        row key, so distinct projected rows are distinct source rows.
        """
        df = self.raw(name)
        return (df.select(*cols) if cols else df).distinct()

    def codes(self, code_table: str, *extra: str) -> DataFrame:
        """One code list: `code` right-trimmed, `label` trimmed, plus extra columns.

        Code lists are short as a rule, so the planner broadcasts them; see `lookup`.
        """
        return (
            self.raw("code_values")
            .filter(F.col("code_table") == code_table)
            .select(F.rtrim("code").alias("code"), F.trim("value").alias("label"), *extra)
        )

    def constituent_ids(self) -> DataFrame:
        return self.raw("constituents").select("constituent_id")


def lookup(df: DataFrame, codes: DataFrame, key: Column, label_name: str, how: str = "left") -> DataFrame:
    """Decodes `key` against a code list and adds its label as `label_name`.

    The code list is de-duplicated on the code so a padded duplicate can never
    multiply fact rows. The planner broadcasts it as long as it is small.
    """
    codes1 = codes.groupBy("code").agg(F.min("label").alias(label_name))
    return df.join(codes1, key == codes1["code"], how).drop(codes1["code"])
