"""Raw text files: where lines end, and how they are numbered."""

import os
import tempfile

import pytest

from rollstream.plans import names
from rollstream.sources.tables import numbered_text_lines, text_lines

# Made-up lines; a carriage return within one belongs to its text.
LINES = ["Nora", "", "Na\rNb", "Nora\r", " Nora", "Nora", "N", "Ünal", "Nora", ""]


@pytest.mark.parametrize("cuts", [[], [3], [1, 2, 7], [0, 10]])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_count_depends_on_lines_alone(spark, cuts, end):
    folder = tempfile.mkdtemp(prefix="lines-")
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(LINES)])):
        with open(os.path.join(folder, f"part-{i}.txt"), "w", newline="", encoding="utf-8") as f:
            f.write("".join(line + end for line in LINES[a:b]))
    # One carriage return is dropped before each newline.
    lines = [line if end == "\r\n" else line.removesuffix("\r") for line in LINES]
    assert [r.line for r in numbered_text_lines(spark, folder).orderBy("line_id").collect()] == lines
    want = {}
    for i, line in enumerate(lines, 1):
        if line.startswith("N"):
            n, first, _ = want.get(line, (0, i, i))
            want[line] = n + 1, first, i
    got = names.text_line_count(spark, folder).collect()
    assert {r.name: (r["count"], r.first_line, r.last_line) for r in got} == want


def test_streamed_lines_end_at_newlines_only(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "a.txt"), "wb") as f:
        f.write(b"Na\rNb\r\nNc\n")
    out = tempfile.mkdtemp(prefix="lines-out-")
    query = text_lines(spark, folder, streaming=True).writeStream.format("parquet")
    query.option("path", f"{out}/t").option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start().awaitTermination()
    assert sorted(r.line for r in spark.read.parquet(f"{out}/t").collect()) == ["Na\rNb", "Nc"]
