"""Command-line interface: ``python -m tillroll.llm JOB --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import get_session

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.quality_verdicts,
        queries.license_labels,
        queries.deduplicated_lines,
        queries.repeated_passages,
        queries.near_copy_classes,
        queries.nearest_embeddings,
        queries.token_counts,
        queries.source_mix,
        queries.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll.llm")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    args = parser.parse_args(argv)
    result = JOBS[args.job](get_session(args.master), args.data)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
