"""Apply one corpus operator to a directory of datasets and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import scratch_scope

JOBS = {
    "quality": queries.quality_scores,
    "languages": queries.predicted_languages,
    "personal-data": queries.personal_data_report,
    "line-dedup": queries.deduplicated_lines,
    "near-duplicates": queries.simhash_groups,
    "contamination": queries.contamination_report,
    "lm-scores": queries.backoff_scores,
    "neighbours": queries.embedding_neighbours,
    "packing": queries.packed_documents,
}


@scratch_scope()
def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and clean up its intermediate results."""
    parser = ArgumentParser(prog="python -m tallyhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="a folder of NAME.parquet data sets")
        subparser.add_argument("output_dir", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(f"corpus-{args.job}"), args.data_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
