"""Mapping tokens through a key -> value table (for example item -> department)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from basketmine.session import materialize

# Up to this many keys the table becomes a literal map inside the expression
# (Spark scans map keys in order, so the map must stay short).
LITERAL_MAP_MAX_KEYS = 64
# Up to this many keys (checked by a count) the table is shipped to every task
# and tokens are looked up in vectorized hash lookups on Arrow batches.
SHIPPED_MAX_KEYS = 1_000_000


def _arrow_lookup(keys: list[str], values: list[str], items: str, out: str):
    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        key_array = pa.array(keys, pa.string())
        value_array = pa.array(values, pa.string())
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(items))
            if isinstance(column, pa.ChunkedArray):
                column = column.combine_chunks()
            positions = pc.index_in(column.values, value_set=key_array)
            mapped = pa.ListArray.from_arrays(column.offsets, pc.take(value_array, positions))
            yield pa.RecordBatch.from_arrays([*batch.columns, mapped], names=[*batch.schema.names, out])

    return run


def _present(values):
    return F.array_distinct(F.filter(values, lambda v: v.isNotNull()))


def map_tokens(df: DataFrame, items: str, table: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the distinct non-null values of ``table`` for the tokens in ``items``.

    Tokens without a key in ``table`` are dropped.  A short table becomes a
    literal map; a table proven to hold at most ``SHIPPED_MAX_KEYS`` keys is
    shipped with the tasks and looked up in Arrow batches (hash lookups, no
    shuffle); anything larger is joined to the exploded tokens.
    """
    pairs = table.select(key, value).filter(F.col(key).isNotNull()).dropDuplicates([key])
    rows = pairs.limit(SHIPPED_MAX_KEYS + 1).collect()
    if len(rows) <= LITERAL_MAP_MAX_KEYS:
        mapping = F.map_from_arrays(
            F.array(*[F.lit(r[key]) for r in rows]).cast("array<string>"),
            F.array(*[F.lit(r[value]) for r in rows]).cast("array<string>"),
        )
        return df.withColumn(out, _present(F.transform(F.col(items), lambda t: F.try_element_at(mapping, t))))
    if len(rows) <= SHIPPED_MAX_KEYS:
        schema = StructType([*df.schema.fields, StructField("_mapped", ArrayType(StringType()))])
        looked_up = df.mapInArrow(_arrow_lookup([r[key] for r in rows], [r[value] for r in rows], items, "_mapped"), schema)
        return looked_up.withColumn(out, _present(F.col("_mapped"))).drop("_mapped")
    keyed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    values = (
        keyed.select("_row", F.explode(items).alias(key))
        .join(pairs, key)
        .filter(F.col(value).isNotNull())
        .groupBy("_row")
        .agg(F.collect_set(value).alias(out))
    )
    return (
        keyed.join(values, "_row", "left")
        .withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))
        .drop("_row")
    )
