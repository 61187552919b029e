"""`python -m keelbook.llm JOB DATA_DIR`: run one of the text jobs from the command line."""

from keelbook.cli import main
from keelbook.llm import jobs

JOBS = (
    jobs.language_id,
    jobs.substring_dedup,
    jobs.source_mix,
    jobs.secret_scan,
    jobs.token_count,
    jobs.decontamination,
    jobs.vector_search,
    jobs.simhash_dedup,
    jobs.chat_format,
    jobs.token_output,
    jobs.vector_compression,
    jobs.html_extraction,
    jobs.source_divergence,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
