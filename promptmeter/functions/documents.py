"""Extract JSON fields by path, parsing the text once per row.

Payload schemas vary by method, so there is no common struct type. Payloads are parsed into a variant and fields are
extracted by path. Keys are camelCase in the log and lowercase in the warehouse, so a plain path is tried in
lowercase first and then as written. `ExactPath` and `LowercasePath` restrict the lookup to a single casing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, greatest

from promptmeter.functions.text import resource_id
from promptmeter.functions.times import parse_rfc3339

# Randomly generated after the input was written, so the input cannot contain it.
_END_SENTINEL = uuid.uuid4().hex


class ExactPath(str):
    """A JSON path that is looked up only as written."""


class LowercasePath(str):
    """A JSON path that is looked up only in lowercase."""


def path_variants(path: str) -> list[str]:
    """Return the casings of `path` to try, in lookup order."""
    if isinstance(path, ExactPath):
        return [path]
    if isinstance(path, LowercasePath):
        return [path.lower()]
    return list(dict.fromkeys([path.lower(), path]))


def parse_json_objects(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the variant `output_col` for `JsonDocument`. It is null unless `input_col` is exactly one JSON object."""
    allow_duplicate_keys(df.sparkSession)
    parsed, validated = map(F.expr, json_parsing_sql(input_col, output_col))
    # The variant must come from a projection. Spark estimates a generator's output size from its input, so once the
    # variant is dropped it would estimate the remaining data at a hundredth of that size and broadcast it.
    return df.withColumn(output_col, parsed).withColumn(
        output_col, evaluate_once(validated)
    )


def json_parsing_sql(input_col: str, parsed_col: str) -> tuple[str, str]:
    """Return two SQL expressions: one to parse `input_col`, and one to validate the result stored in `parsed_col`.

    Spark's parser stops after the first value and would accept `{"a":1} junk`. To reject trailing content, the text
    is parsed as the first element of an array whose second element must be the end sentinel.
    """
    return (
        f"CASE WHEN startswith(trim(LEADING ' \t\r\n' FROM `{input_col}`), '{{') "
        f"""THEN try_parse_json(concat('[', `{input_col}`, ',"{_END_SENTINEL}"]')) END""",
        f"CASE WHEN try_variant_get(`{parsed_col}`, '$[1]', 'string') = '{_END_SENTINEL}' THEN `{parsed_col}` END",
    )


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate JSON keys, keeping the last value.

    Spark reads this setting at query execution time, so it must remain set.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator so the optimizer does not inline it into every filter that uses it.

    Predicates on other columns can still be pushed down through the generator to the scan.
    """
    return explode(array(expr))


def isolate_codegen(expr: Column) -> Column:
    """Reference `expr` twice so that subexpression elimination moves it into its own generated method.

    Otherwise, a projection with dozens of paths becomes one method too large to JIT-compile and runs at half speed.
    """
    return greatest(expr, expr)


@dataclass(frozen=True)
class JsonDocument:
    """Accessor for the JSON value at `root` in a variant column. The default root matches `parse_json_objects`."""

    column: str
    root: str = "$[0]"

    def under(self, key: str) -> JsonDocument:
        """Return the nested document at `key`."""
        return JsonDocument(self.column, self._locate(key))

    def text(self, *paths: str) -> Column:
        """Extract the first scalar found at `paths` as a string. Objects, arrays and JSON nulls count as missing."""
        return _coalesce_exprs(
            [
                self._scalar(candidate)
                for path in paths
                for candidate in path_variants(path)
            ]
        )

    def whole_number(self, path: str) -> Column:
        """Extract the 64-bit integer at `path`, encoded as a number or a digit string. Other values return null."""
        branches = []
        for candidate in path_variants(path):
            value_type = self._kind(candidate)
            value = self._get(candidate, "string")
            cast_sql = (
                rf"try_cast(regexp_extract({value}, r'\A-?[0-9]+\z', 0) AS BIGINT)"
            )
            branches.append(
                f"WHEN {value_type} IN ('STRING', 'BIGINT') THEN {cast_sql}"
            )
            branches.append(f"WHEN {self._scalar(candidate)} IS NOT NULL THEN NULL")
        return F.expr(f"CASE {' '.join(branches[:-1])} END")

    def instant(self, path: str) -> Column:
        """Parse the RFC 3339 timestamp at `path`. Other values return null."""
        return parse_rfc3339(self.text(path))

    def resource_id(self, collection: str, *paths: str) -> Column:
        """Extract the `collection` id from the first resource name at `paths` that contains one."""
        return coalesce(*[resource_id(self.text(path), collection) for path in paths])

    def has(self, path: str) -> Column:
        """Check whether `path` exists and is not JSON null."""
        return _coalesce_exprs(
            [self._get(candidate, "string") for candidate in path_variants(path)]
        ).isNotNull()

    def json(self, path: str) -> Column:
        """Serialize the subtree at `path` to a JSON string. Return null if it is missing or JSON null."""
        return _coalesce_exprs(
            [
                f"nullif(to_json({self._get(candidate, 'variant')}), 'null')"
                for candidate in path_variants(path)
            ]
        )

    def elements(self, path: str) -> Column:
        """Extract the JSON array at `path` as an array of variants, or null if there is no array."""
        return F.expr(self._elements(path))

    def texts(self, path: str, key: str = "") -> Column:
        """Extract each array element at `path`, or its `key` field, as a scalar string. Nulls are preserved."""
        return F.expr(
            f"transform({self._elements(path)}, element -> {JsonDocument('element', '$')._scalar(key)})"
        )

    def _locate(self, path: str) -> str:
        return (
            self.root + path
            if not path or path.startswith("[")
            else f"{self.root}.{path}"
        )

    def _get(self, path: str, data_type: str) -> str:
        return (
            f"try_variant_get(`{self.column}`, '{self._locate(path)}', '{data_type}')"
        )

    def _kind(self, path: str) -> str:
        return f"schema_of_variant({self._get(path, 'variant')})"

    def _scalar(self, path: str) -> str:
        # Only the complex types OBJECT<...> and ARRAY<...> end in '>'.
        return f"CASE WHEN NOT endswith({self._kind(path)}, '>') THEN {self._get(path, 'string')} END"

    def _elements(self, path: str) -> str:
        return f"coalesce({', '.join(self._get(candidate, 'array<variant>') for candidate in path_variants(path))})"


def _coalesce_exprs(expressions: list[str]) -> Column:
    return F.expr(
        f"coalesce({', '.join(expressions)})" if expressions else "CAST(NULL AS STRING)"
    )
