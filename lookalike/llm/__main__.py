"""CLI entry point for corpus jobs: ``python -m lookalike.llm <job> <data_dir> [options]``."""

from lookalike.cli import main
from lookalike.llm.chat import formatted_conversations
from lookalike.llm.decontamination import benchmark_leaks
from lookalike.llm.language import language_predictions
from lookalike.llm.licenses import license_mentions
from lookalike.llm.mixing import source_mix
from lookalike.llm.near_duplicates import near_duplicate_classes
from lookalike.llm.quality import quality_verdicts
from lookalike.llm.sanitisation import personal_data_spans
from lookalike.llm.sharding import shard_assignments
from lookalike.llm.token_store import token_files

JOBS = (
    quality_verdicts,
    language_predictions,
    near_duplicate_classes,
    benchmark_leaks,
    personal_data_spans,
    license_mentions,
    source_mix,
    shard_assignments,
    formatted_conversations,
    token_files,
)

if __name__ == "__main__":
    main(jobs=JOBS)
