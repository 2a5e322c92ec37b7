"""A versioned table for exactly-once updates from streaming micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskloom.sources import files


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder`` and resumes from there on restart.

    ``every`` is the trigger interval, such as '1 minute'. Without it, the query processes available files and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


class SnapshotTable:
    """A merge-on-read table of Parquet layers, which ``combine`` reduces to one row per key.

    Each batch writes its changes as a new layer, compacting them with the newest layers of similar or smaller size.
    Layer sizes roughly halve from oldest to newest, so the layer count is logarithmic and a row is rewritten only
    when its layer roughly doubles. The amortised write cost therefore scales with batch size, not table size.

    A layer is written to a slot that the previous version does not use, and a small manifest listing the slots is
    written last. A version is therefore visible only once complete, and a batch that Spark replays after a crash
    starts from the same previous version. A version remains readable until the second batch after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._combine = combine

    def _manifests(self, before_batch_id: int | None = None) -> list[dict]:
        manifests = []
        for path in files.glob_paths(self.spark, f"{self.folder}/manifest-*.json"):
            # Skip a manifest truncated by a crash; its batch will be replayed.
            with suppress(json.JSONDecodeError):
                manifests.append(json.loads(files.read_text(self.spark, path)))
        selected = (
            manifest
            for manifest in manifests
            if before_batch_id is None or manifest["batch"] < before_batch_id
        )
        return sorted(selected, key=lambda manifest: manifest["batch"])

    def _before(self, batch_id: int) -> dict:
        return [{"file": 1, "layers": []}, *self._manifests(batch_id)][-1]

    def _path(self, slot: int) -> str:
        return f"{self.folder}/rows/slot-{slot}"

    def _stacked(self, layers: Sequence[dict], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(self._path(layer["slot"]) for layer in layers)
        )

    def _write(
        self, df: DataFrame, batch_id: int, retained_layers: Sequence[dict]
    ) -> None:
        """Write ``df`` as a new layer and commit it with ``retained_layers`` as the version for ``batch_id``."""
        previous_manifest = self._before(batch_id)
        used_slots = {layer["slot"] for layer in previous_manifest["layers"]}
        layer = {"slot": next(slot for slot in count() if slot not in used_slots)}
        df.hint("rebalance").write.mode("overwrite").parquet(self._path(layer["slot"]))
        layer["rows"] = self._stacked([layer], df.schema).count()

        manifest = {
            "batch": batch_id,
            "file": 1 - previous_manifest["file"],
            "layers": [*retained_layers, layer],
        }
        content = json.dumps({**manifest, "schema": df.schema.jsonValue()})
        files.write_text(
            self.spark, f"{self.folder}/manifest-{manifest['file']}.json", content
        )

    def versions(self) -> list[int]:
        """Return the batch IDs of the last two committed versions, oldest first."""
        return [manifest["batch"] for manifest in self._manifests()]

    def read(self) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        if not (manifests := self._manifests()):
            return None
        layers = manifests[-1]["layers"]
        df = self._stacked(layers, StructType.fromJson(manifests[-1]["schema"]))
        return self._combine(df) if len(layers) > 1 else df

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the full snapshot for ``batch_id``. Intended for small tables."""
        self._write(df, batch_id, [])

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's changes, which must already be combined to one row per key."""
        retained_layers = self._before(batch_id)["layers"]
        to_compact = []
        changes = changes.persist()
        try:
            row_count = changes.count()
            while (
                retained_layers
                and retained_layers[-1]["rows"].bit_length() <= row_count.bit_length()
            ):
                to_compact.append(retained_layers.pop())
                row_count += to_compact[-1]["rows"]
            df = (
                self._combine(
                    changes.unionByName(self._stacked(to_compact, changes.schema))
                )
                if to_compact
                else changes
            )
            self._write(df, batch_id, retained_layers)
        finally:
            changes.unpersist()
