"""Run a corpus query from the command line: ``python -m cratemill.llm --help``."""

from cratemill.cli import main
from cratemill.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.source_mix,
        queries.benchmark_contamination,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.nearest_embeddings,
        queries.document_shards,
        queries.formatted_conversations,
        queries.repeated_passages,
        queries.near_duplicates,
        queries.token_stream,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
