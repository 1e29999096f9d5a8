"""Run a training-data operator on a full input table and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from payatlas.llm import queries
from payatlas.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.document_languages,
        queries.duplicate_documents,
        queries.deduplicated_passages,
        queries.document_secrets,
        queries.document_licenses,
        queries.piece_round_trips,
        queries.packed_sequences,
        queries.document_shards,
        queries.embedding_neighbours,
        queries.duplicate_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Fail without overwriting if the output directory already exists."""
    parser = ArgumentParser(prog="python -m payatlas.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and embeddings"
    )
    parser.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
