"""The writing jobs: output formats, refusal to overwrite, single-pass outputs."""

import os
import tempfile

import pytest

from rollstream.plans import loop, names, numbers, people, sales
from rollstream.sources.tables import table_path


def read_lines(path):
    out = []
    for root, _, files in os.walk(path):
        for f in sorted(files):
            if f.startswith("part-"):
                with open(os.path.join(root, f), encoding="utf-8") as fh:
                    out.extend(fh.read().split("\n")[:-1])
    return out


@pytest.fixture()
def out():
    return os.path.join(tempfile.mkdtemp(prefix="rollstream-job-"), "out")


def test_name_count_job(spark, small, out):
    assert names.write_name_count(spark, table_path(small, "name_lines"), None) is False
    assert names.write_name_count(spark, table_path(small, "name_lines"), out) is True
    lines = sorted(read_lines(out))
    want = sorted(f"{r.name} {r['count']}" for r in names.name_count(spark, small).collect())
    assert lines == want
    with pytest.raises(Exception):
        names.write_name_count(spark, table_path(small, "name_lines"), out)


def test_person_location_job(spark, small, out):
    people.write_person_location(
        spark, table_path(small, "person_lines"), table_path(small, "location_lines"), out, out + "-bad"
    )
    want = sorted(f"{r.id} {r.name} {r.place}" for r in people.person_location_join(spark, small).collect())
    assert sorted(read_lines(out)) == want
    assert spark.read.parquet(out + "-bad").count() > 0


def sales_by_month(spark, base_dir):
    months = {}
    for r in sales.sales_line_parse(spark, base_dir).orderBy("seq").collect():
        months.setdefault(r.month, []).append(r)
    return months


def test_monthly_stats_five_outputs(spark, small, out):
    sales.write_monthly_profit_stats(spark, table_path(small, "profit_lines"), out)
    folders = sorted(f for f in os.listdir(out) if f.startswith("output="))
    assert folders == ["output=max", "output=maxBy", "output=min", "output=minBy", "output=sum"]
    want = {o: [] for o in ["sum", "min", "minBy", "max", "maxBy"]}
    for month, found in sales_by_month(spark, small).items():
        category, product = found[0].category, found[0]["product"]
        for n in range(1, len(found) + 1):
            # Of equal profits the first sale counts, as with min and max over a list.
            low, high = min(found[:n], key=lambda r: r.profit), max(found[:n], key=lambda r: r.profit)
            for output, profit in (("sum", sum(r.profit for r in found[:n])), ("min", low.profit), ("max", high.profit)):
                want[output].append(f"({month},{category},{product},{profit})")
            for output, r in (("minBy", low), ("maxBy", high)):
                want[output].append(f"({month},{r.category},{r['product']},{r.profit})")
    for output, lines in want.items():
        assert sorted(read_lines(os.path.join(out, f"output={output}"))) == sorted(lines)
    assert want["min"] != want["minBy"] and want["max"] != want["maxBy"]


def test_average_and_loop_lines(spark, small, out):
    sales.write_average_profit(spark, table_path(small, "profit_lines"), out)
    want = []
    for month, found in sales_by_month(spark, small).items():
        means = [sum(r.profit for r in found[:n]) / n for n in range(1, len(found) + 1)]
        want += [(month, mean) for mean in means]
    lines = [line[1:-1].rsplit(",", 1) for line in read_lines(out)]
    assert sorted((month, float(mean)) for month, mean in lines) == sorted(want)
    loop.write_count_up_to_ten(spark, table_path(small, "loop_seeds"), out + "-loop")
    seeds = spark.read.parquet(table_path(small, "loop_seeds")).collect()
    assert sorted(read_lines(out + "-loop")) == sorted(f"(10,{r.steps + 10 - r.value})" for r in seeds)


def test_odd_even_outputs(spark, small, out):
    numbers.write_odd_even(spark, table_path(small, "number_lines"), out)
    routed = numbers.odd_even_split(spark, small)
    assert len(read_lines(os.path.join(out, "output=main"))) == routed.count()
    odd = sorted(int(x) for x in read_lines(os.path.join(out, "output=odd")))
    assert odd == sorted(r.value for r in routed.filter("route = 'odd'").collect())


def test_command_line_jobs(spark, small, out, capsys):
    from rollstream import cli

    assert cli.main(["name-count", "--input", table_path(small, "name_lines")]) == 0
    assert "nothing was run" in capsys.readouterr().out
    assert not os.path.exists(out)
    assert cli.main(["name-count", "--input", table_path(small, "name_lines"), "--output", out]) == 0
    assert len(read_lines(out)) == names.name_count(spark, small).count()
    assert cli.main(["odd-even", "--input", table_path(small, "number_lines"), "--output", out + "-oe"]) == 0
    assert sorted(f for f in os.listdir(out + "-oe") if f.startswith("output=")) == [
        "output=even", "output=main", "output=odd"
    ]


def test_parsed_sales_and_fold_keep_bad_lines(spark, small, out):
    source = table_path(small, "profit_lines")
    sales.write_parsed_sales(spark, source, out, out + "-bad")
    good = sales.sales_line_parse(spark, small)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, good.collect()))
    bad = spark.read.parquet(out + "-bad").select("seq", "line").collect()
    assert len(bad) + good.count() == spark.read.parquet(source).count()

    sales.write_profit_reduce(spark, source, out + "-fold", out + "-fold-bad")
    folded = sales.monthly_profit_reduce(spark, small).collect()
    want = [f"({r.month},{r.category},{r['product']},{r.profit_sum},{r.sale_count})" for r in folded]
    assert sorted(read_lines(out + "-fold")) == sorted(want)
    assert sorted(spark.read.parquet(out + "-fold-bad").select("seq", "line").collect()) == sorted(bad)
