"""A log folder that is indexed file by file, stopped, started again and archived."""

import os

from beaconlake.plans import log_folder_jobs as jobs
from beaconlake.schemas import LOG_DOC_SCHEMA
from beaconlake.sinks.files import read_table_folder, table_folder_writer
from beaconlake.sinks.index import index_folder_writer, read_index_folder

# Made-up lines of two days, and one that is no log line.
LINE = '1.2.3.4 - - [{}/Mar/2026:20:00:01 +0800] "GET /{} HTTP/1.1" 200 12 "-" "x" "-"'


def test_each_line_once_and_each_file_archived(spark, tmp_path):
    root = f"{tmp_path}/job"
    os.makedirs(f"{root}/logs")

    def start():
        return jobs.index_log_folder(spark, f"{root}/logs", f"{root}/archive", index_folder_writer(f"{root}/index"),
                                     table_folder_writer(f"{root}/counts"), f"{root}/checkpoint", fallback_ms=0)

    def add(name, lines):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        os.rename(tmp_path / name, f"{root}/logs/{name}")

    add("a.log", [LINE.format("06", 1), LINE.format("06", 1), LINE.format("07", 2)])
    query = start()
    query.processAllAvailable()
    add("b.log", [LINE.format("07", 3), "-- MARK --"])
    jobs.finish_log_folder(spark, query, f"{root}/logs")
    add("c.log", [LINE.format("06", 4)])
    jobs.finish_log_folder(spark, start(), f"{root}/logs")

    counts = jobs.documents_per_file(read_table_folder(spark, f"{root}/counts")).collect()
    day = "nginx-access-2026-03-"
    assert {(r.file, r.index_name): r.documents for r in counts} == {
        ("a.log", day + "06"): 2, ("a.log", day + "07"): 1, ("b.log", day + "07"): 1, ("b.log", "nginx-access-1970-01-01"): 1,
        ("c.log", day + "06"): 1}
    documents = read_index_folder(spark, f"{root}/index", LOG_DOC_SCHEMA.__class__([f for f in LOG_DOC_SCHEMA if not f.name.startswith("kafka")]))
    assert sorted(r.request for r in documents.collect()) == ["", "GET /1", "GET /1", "GET /2", "GET /3", "GET /4"]
    archived = {name: os.path.join(path, name) for path, _, names in os.walk(f"{root}/archive") for name in names}
    assert {"a.log", "b.log", "c.log"} <= archived.keys() and not [n for n in os.listdir(f"{root}/logs") if len(n) == 5]
    assert open(archived["c.log"]).read() == LINE.format("06", 4) + "\n"
