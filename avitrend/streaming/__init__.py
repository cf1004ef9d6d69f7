"""Structured Streaming jobs that keep the census tables current.

Deliveries land as Parquet files in a folder; each job reads that folder as
a stream, processes micro-batches with ``foreachBatch`` and keeps its
progress in a checkpoint below a state folder, so a stopped job resumes
where it left off and a replayed batch changes nothing.
"""

from avitrend.streaming.survey_ingest import current_survey, start_survey_ingest

__all__ = ["current_survey", "start_survey_ingest"]
