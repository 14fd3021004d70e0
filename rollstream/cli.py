"""Command-line entry for the batch jobs, for use with ``spark-submit``.

Each subcommand reads the input paths given at launch and writes to the
output path; an existing output is never overwritten.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from rollstream.plans import categories, loop, names, numbers, people, sales, users


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rollstream")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("name-count", help="count lines starting with N")
    p.add_argument("--input", required=True)
    p.add_argument("--output")

    p = sub.add_parser("person-location", help="join id,name and id,place lines")
    p.add_argument("--persons", required=True)
    p.add_argument("--locations", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--how", default="full", choices=["inner", "left", "right", "full"])

    for name, help_text in [
        ("profit-stats", "five running profit outputs per sale"),
        ("average-profit", "running average profit per sale"),
        ("profit-reduce", "running profit sum and count per sale"),
        ("parse-sales", "valid sales as a table"),
        ("category-profit", "profit per calendar month and category"),
        ("odd-even", "route integers to main, even and odd outputs"),
    ]:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--quarantine")

    p = sub.add_parser("user-load", help="insert user rows into an existing table over JDBC")
    p.add_argument("--input", required=True)
    p.add_argument("--url", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--driver")
    p.add_argument("--user")
    p.add_argument("--password-env", help="environment variable holding the password")

    p = sub.add_parser("count-up-to-ten", help="loop seeds until their value is 10")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    for p in sub.choices.values():
        p.add_argument("--format", default="parquet", choices=["parquet", "text"],
                       help="stored line table (parquet) or raw text files")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rollstream-{args.job}").getOrCreate()
    if args.job == "name-count":
        if not names.write_name_count(spark, args.input, args.output, input_format=args.format):
            print("no --output given; nothing was run")
    elif args.job == "person-location":
        people.write_person_location(
            spark, args.persons, args.locations, args.output, args.quarantine, args.how, args.format
        )
    elif args.job == "profit-stats":
        sales.write_monthly_profit_stats(spark, args.input, args.output, args.quarantine, args.format)
    elif args.job == "average-profit":
        sales.write_average_profit(spark, args.input, args.output, args.quarantine, args.format)
    elif args.job == "profit-reduce":
        sales.write_profit_reduce(spark, args.input, args.output, args.quarantine, args.format)
    elif args.job == "parse-sales":
        sales.write_parsed_sales(spark, args.input, args.output, args.quarantine, args.format)
    elif args.job == "category-profit":
        categories.write_monthly_category_profit(spark, args.input, args.output, args.quarantine, args.format)
    elif args.job == "odd-even":
        numbers.write_odd_even(spark, args.input, args.output, args.quarantine, args.format)
    elif args.job == "user-load":
        password = os.environ.get(args.password_env) if args.password_env else None
        users.load_users(spark, args.input, args.url, args.table, args.driver, args.user, password)
    elif args.job == "count-up-to-ten":
        loop.write_count_up_to_ten(spark, args.input, args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
