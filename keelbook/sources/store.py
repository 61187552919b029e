"""A directory of Parquet tables with atomic multi-table commits."""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from keelbook.session import run_concurrently
from keelbook.sources.files import FileSystemClient
from keelbook.sources.workspace import new_scratch_path

PART_COLUMN = "_part"
MAX_PART_ROWS = 2_000_000


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for a persistent table, using Zstandard unless a codec is configured."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")


class VersionedStore:
    """Versioned storage for a job's output tables.

    Every write goes to a new directory under `data/`. A numbered manifest under `commits/` then
    lists the directories that make up each table. Readers use the latest manifest, so they never
    see a partial run, and no file that a query plan may still read is overwritten or deleted.
    Each data file is a part, which a commit can retire individually. A store supports one writer
    at a time. The metadata in `notes` is persisted with the next commit.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at `root`, or create one in the cluster's shared scratch directory."""
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "store"))
        self._files = FileSystemClient(spark, self.root)
        self._tables: dict[str, dict] = {}
        self.prepared: dict[str, str] = {}
        self.progress: dict[str, int] = {}
        self.notes: dict = {}
        self.version = 0
        commits = [
            n for n in self._files.names(f"{self.root}/commits") if n.endswith(".json")
        ]
        if commits:
            self._adopt(
                json.loads(self._files.read_text(f"{self.root}/commits/{commits[-1]}"))
            )

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories, or the remaining files of partly retired ones."""
        entry = self._tables.get(name, {"folders": []})
        return [f"{self.root}/{folder}" for folder in entry["folders"]]

    def read(
        self, name: str, parts: Sequence[str] = (), with_part: bool = False
    ) -> DataFrame:
        """Read a table as of the latest commit, or only `parts` (values of `PART_COLUMN`)."""
        schema = StructType.fromJson(self._tables[name]["schema"])
        paths = [unquote(part) for part in parts] or self.folders(name)
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.selectExpr(
            *schema.names, *[f"_metadata.file_path AS {PART_COLUMN}"] * with_part
        )

    def prepare(self, name: str, df: DataFrame) -> None:
        """Write a new table's initial rows, to be published by the next commit appending to it."""
        self.prepared[name] = self._write(name, df, self._new_attempt())

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        progress: Mapping[str, int] | None = None,
        partition_by: Mapping[str, str] | None = None,
        retire: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Atomically replace some tables, append to others and record progress.

        `partition_by` maps a replaced table to its partition column.
        `retire` maps a table being appended to onto the part files to drop from it.
        Raises `FileExistsError` if another writer has committed since the store was opened.
        """
        append = append or {}
        writes = {**(replace or {}), **append}
        attempt_id = self._new_attempt()

        def write_table(name: str) -> dict:
            folder = self._write(
                name, writes[name], attempt_id, (partition_by or {}).get(name)
            )
            retained_paths = (
                self._without(name, (retire or {}).get(name, ()))
                if name in append
                else []
            )
            return {
                "schema": writes[name].schema.jsonValue(),
                "folders": [*retained_paths, folder],
            }

        manifest = {
            "version": self.version + 1,
            "tables": self._tables
            | dict(zip(writes, run_concurrently(self.spark, write_table, writes))),
            "progress": {**self.progress, **(progress or {})},
            "notes": self.notes,
        }
        temp_path = f"{self.root}/commits/{attempt_id}.draft"
        self._files.write_text(temp_path, json.dumps(manifest))
        self._files.move(
            temp_path, f"{self.root}/commits/{manifest['version']:09d}.json"
        )
        self._adopt(manifest)
        self.prepared = {
            name: path for name, path in self.prepared.items() if name not in writes
        }

    def _new_attempt(self) -> str:
        return f"{self.version + 1:09d}-{uuid.uuid4().hex}"

    def _write(
        self, name: str, df: DataFrame, attempt_id: str, partition_by: str | None = None
    ) -> str:
        folder = f"data/{name}/{attempt_id}"
        writer = table_writer(df).option("maxRecordsPerFile", MAX_PART_ROWS)
        writer.parquet(f"{self.root}/{folder}", partitionBy=partition_by)
        return folder

    def _without(self, name: str, parts: Sequence[str]) -> list[str]:
        """Return a table's entries minus `parts`, expanding affected directories into files."""
        if name not in self:
            return [self.prepared[name]] if name in self.prepared else []
        retired_parts = {"/".join(part.split("/")[-4:]) for part in parts}
        affected_dirs = {part.rpartition("/")[0] for part in retired_parts}
        entries = []
        for entry in self._tables[name]["folders"]:
            if entry in affected_dirs:
                files = self._files.names(f"{self.root}/{entry}")
                entries += [
                    f"{entry}/{file}" for file in files if file.endswith(".parquet")
                ]
            else:
                entries.append(entry)
        return [entry for entry in entries if entry not in retired_parts]

    def _adopt(self, manifest: dict) -> None:
        self.version = manifest["version"]
        self._tables = manifest["tables"]
        self.progress = manifest["progress"]
        self.notes = manifest.get("notes", {})
