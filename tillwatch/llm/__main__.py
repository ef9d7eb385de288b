"""Command-line entry point: ``python -m tillwatch.llm JOB DATA_DIR [options]``."""

from tillwatch.cli import main
from tillwatch.llm import queries

JOBS = {
    "Filter": (
        queries.document_languages,
        queries.quality_scores,
        queries.url_verdicts,
        queries.language_model_scores,
    ),
    "Deduplicate": (
        queries.exact_copy_groups,
        queries.near_copy_groups,
        queries.unrepeated_words,
        queries.near_vector_groups,
    ),
    "Assemble": (queries.mixing_rates, queries.packed_pieces),
}

if __name__ == "__main__":
    main(catalog=JOBS)
