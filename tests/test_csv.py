"""Reading catalog CSV files: positions, quotes, nulls, short and wide rows, quarantine."""

from __future__ import annotations

import os
import tempfile
from catalog_analytics.sources.folders import LISTING_TASKS
from catalog_analytics.streaming import ingest as stream_ingest

HEADER = "id,dateAdded,dateUpdated,asins,brand,categories,primaryCategories,colors"

# Made-up feed lines with the awkward cases of real CSV exports.
DIRTY_FILE = "\n".join([
    HEADER,
    "d1,2021-05-04T13:00:00Z,,,,,,Blue",
    "d2,,,,Alder,,,Blue",
    "d3,not-a-date,,,Alder,,,Blue",
    HEADER,
    "",
    "d6,2021-05-04T01:00:00Z,,,Alder",
    "d7,2021-05-04T02:00:00Z,,,Alder,,,Blue,extra,extra",
    'd8,2021-05-04T03:00:00Z,,,Alder,"5"" heel,Boots",,Blue',
    'd9,2021-05-04T04:00:00Z,"",,"Alder ",,," Blue,"',
]) + "\n"


def _folder() -> str:
    folder = tempfile.mkdtemp(prefix="csv-test-")
    with open(os.path.join(folder, "feed-1.csv"), "w", encoding="utf-8") as handle:
        handle.write(DIRTY_FILE)
    return folder


def test_compacted_ingestion_reads_one_snapshot(spark, tmp_path):
    (folder := tmp_path / "csv").mkdir()
    for name in ("a.csv", "b.csv"):
        (folder / name).write_text(DIRTY_FILE)
        stream_ingest.start_csv_ingest(spark, str(folder), str(tmp_path)).awaitTermination()
    tables = lambda: [read(spark, str(tmp_path)) for read in (stream_ingest.read_accepted, stream_ingest.read_quarantine)]
    before = [sorted(map(repr, table.collect())) for table in tables()]
    assert [len(rows) for rows in before] == [10, 6]
    stream_ingest.compact(spark, str(tmp_path))
    assert [sorted(map(repr, table.collect())) for table in tables()] == before
    assert all("/snapshot=" in path for table in tables() for path in table.inputFiles())


def test_a_stream_lists_many_folders_in_few_tasks(spark, tmp_path):
    names = [f"f{n}.csv" for n in range(LISTING_TASKS + 20)]
    for name in names:
        (folder := tmp_path / "csv" / f"file_name={name}").mkdir(parents=True)
        (folder / "part.csv").write_text(f"{HEADER}\nd1,2021-05-04T13:00:00Z,,,Alder\n")
    query = stream_ingest.start_csv_ingest(spark, str(tmp_path / "csv"), str(tmp_path))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages) == LISTING_TASKS
    assert sorted(row.file_name for row in stream_ingest.read_accepted(spark, str(tmp_path)).collect()) == sorted(names)
