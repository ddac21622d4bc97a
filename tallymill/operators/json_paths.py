"""Path profiling for JSON documents of unknown schema and nesting depth."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions.json_text import (
    JSON_TYPE_BY_FIRST_CHAR,
    is_json,
    tokenize_json,
)
from tallymill.operators.columns import with_column_evaluated_once
from tallymill.operators.sizes import repartition_for_parallelism

_SUMMARY_SCHEMA = "path string, json_type string, occurrences bigint, texts bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"


def profile_json_paths(df: DataFrame, json_col: str, timestamp_col: str) -> DataFrame:
    """Compute `occurrences`, document count (`texts`), `first_seen` and `last_seen` per `path` and `json_type`.

    Documents that are not strict JSON are skipped, and duplicate keys keep their last value. Spark validates and
    tokenizes the documents. Nesting is then resolved level by level for a whole Arrow batch at once, so there is
    no depth limit and tasks emit only per-path summaries.
    """
    validated = with_column_evaluated_once(
        repartition_for_parallelism(df.select(json_col, timestamp_col)),
        "_valid",
        is_json(col(json_col)),
    )
    tokens = (
        validated.filter("_valid")
        .select(*tokenize_json(col(json_col)), timestamp_col)
        .toDF("names", "firsts", "at")
    )
    return (
        tokens.mapInArrow(_summarize, _SUMMARY_SCHEMA)
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("texts").alias("texts"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first_chars = batch["firsts"].flatten()
        paths, path_ids = _resolve_paths(batch["names"].flatten(), first_chars)
        type_indices = pc.index_in(first_chars, pa.array(list(JSON_TYPE_BY_FIRST_CHAR)))
        json_types = (
            pa.array(list(JSON_TYPE_BY_FIRST_CHAR.values()))
            .take(type_indices)
            .fill_null("number")
        )
        tokens = pa.table(
            {
                "text": pc.list_parent_indices(batch["firsts"]),
                "path": path_ids,
                "kind": json_types,
            }
        )
        per_document = (
            tokens.filter(path_ids >= 0)
            .group_by(tokens.column_names, False)
            .aggregate([([], "count_all")])
        )
        per_document = per_document.append_column(
            "at", batch["at"].take(per_document["text"])
        )
        aggregations = [
            ("count_all", "sum"),
            ("text", "count"),
            ("at", "min"),
            ("at", "max"),
        ]
        summary = per_document.group_by(["path", "kind"], False).aggregate(aggregations)
        summary = summary.set_column(0, "path", pa.array(paths).take(summary["path"]))
        yield from summary.rename_columns(
            [field.split()[0] for field in _SUMMARY_SCHEMA.split(",")]
        ).to_batches()


def _resolve_paths(
    names: pa.Array, first_chars: pa.Array
) -> tuple[list[str], np.ndarray]:
    """Return the distinct paths and each token's path index, or -1 for closing brackets and overridden members."""
    is_open, is_close = (
        pc.is_in(first_chars, pa.array(list(brackets))).to_numpy(zero_copy_only=False)
        for brackets in ("[{", "]}")
    )
    value_indices = np.flatnonzero(~is_close)
    depths = (np.cumsum(is_open) - np.cumsum(is_close) - is_open)[value_indices]
    levels = np.split(
        value_indices[np.argsort(depths, kind="stable")],
        np.cumsum(np.bincount(depths))[:-1],
    )
    encoded_names = names.dictionary_encode()
    segments = pa.array(
        map(_format_path_segment, encoded_names.dictionary.to_pylist())
    ).dictionary_encode()
    segment_ids, segments = (
        segments.indices.to_numpy()[encoded_names.indices.to_numpy()],
        segments.dictionary.to_pylist(),
    )
    is_array_element = pc.equal(names, "").to_numpy(zero_copy_only=False)

    path_to_id = {"$": 0}
    path_ids = np.full(len(first_chars), -1)
    paths, path_ids[levels[0]] = ["$"], 0
    for parent_level, level in zip(levels, levels[1:], strict=False):
        parents = parent_level[np.searchsorted(parent_level, level) - 1]
        keep_mask = is_array_element[level]
        keep_mask[
            -1
            - np.unique(
                (parents * len(segments) + segment_ids[level])[::-1], return_index=True
            )[1]
        ] = True
        keep_mask &= path_ids[parents] >= 0
        pairs, pair_indices = np.unique(
            (path_ids[parents] * len(segments) + segment_ids[level])[keep_mask],
            return_inverse=True,
        )
        level_paths = [
            paths[parent_id] + segments[segment_id]
            for parent_id, segment_id in zip(
                *np.divmod(pairs, len(segments)), strict=True
            )
        ]
        for path in level_paths:
            if path_to_id.setdefault(path, len(paths)) == len(paths):
                paths.append(path)
        path_ids[level[keep_mask]] = np.array(
            [path_to_id[path] for path in level_paths]
        )[pair_indices]
    return paths, path_ids


def _format_path_segment(quoted_name: str) -> str:
    """Return `.key` for a member or `[]` for an array element, replacing lone surrogates that UTF-8 cannot encode."""
    return (
        "." + json.loads(quoted_name).encode(errors="replace").decode()
        if quoted_name
        else "[]"
    )
