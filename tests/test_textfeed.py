"""Lines of plain text files, numbered alike however Spark cuts the files."""

import os

from keyflux.operators import delivery
from keyflux.operators.ingest import parse_records
from keyflux.operators.metrics import running_metrics_of_records
from keyflux.sources import textfeed


def _write(folder, files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)


def test_numbers_do_not_depend_on_blocks(spark, scratch_dir):
    # Made-up lines: valid, empty, with carriage returns and separators that do not end a line.
    many = "".join(f"[{i}, key {i % 9}]\n" for i in range(5000))
    files = {"b.txt": many, "a.txt": "[1, USA]\n\n[x, bad]\r\n[2, A\rB C]\n", "c.txt": "", "d.txt": "[7, last]"}
    _write(f"{scratch_dir}/feed", files)
    want, offset = [], 0
    for name in sorted(files):
        lines = files[name].split("\n")
        for number, value in enumerate(lines[:-1] if not lines[-1] else lines, 1):
            offset += 1
            want.append((name, number, offset, value))
    found = []
    for size in ("4096", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = textfeed.run_text_ingest(spark, f"{scratch_dir}/feed", f"{scratch_dir}/job-{size}").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        found.append(sorted(rows, key=lambda row: row.line_offset))
        assert [tuple(row)[:4] for row in found[-1]] == want
    assert found[0] == found[1]
    first = found[0][:4]
    assert [(row.id, row.key, row.reason) for row in first] == [
        (1, "USA", None), (None, None, "no_fields"), (None, None, "bad_id"), (2, "A\rB C", None),
    ]
    assert spark.read.parquet(f"{scratch_dir}/job-128m/rejects").count() == 2
    blocks = spark.read.parquet(f"{scratch_dir}/job-4096/lines").where("file_name = 'b.txt'").select("block").distinct()
    assert blocks.count() > 10
    # Folders by outcome would cost every task a sort of its lines.
    assert not [name for name in os.listdir(f"{scratch_dir}/job-128m/lines") if "=" in name]


def test_reports_and_metrics_work_on_text_files(spark, scratch_dir):
    _write(f"{scratch_dir}/feed", {"a.txt": "[1, USA]\nbad\n[2, usa]\n", "b.txt": "[1, USA]\n"})
    lines = textfeed.text_feed_lines(spark, f"{scratch_dir}/feed", f"{scratch_dir}/job")
    metrics = running_metrics_of_records(parse_records(lines)).orderBy("msg_count").collect()
    assert [(row.line_id, row.uniq, row.msg_count) for row in metrics] == [(1, 1, 1), (3, 2, 2), (4, 2, 3)]
    assert delivery.late_line_report(lines).count() == 0
