"""Live forms of the jobs as checkpointed Structured Streaming queries.

Every ``start_*`` function takes a streaming DataFrame (see
``keyflux.sources.stream_log``), output folders and a checkpoint folder
below ``spark.checkpoint.dir``, and returns the started query.  A restarted
query resumes from its committed positions with its state intact.

Outputs may be folders or writers (functions of a batch and its number, such as
``keyflux.sources.kafka.topic_writer``).  In a folder each micro-batch has its own
``batch_id=<n>`` folder, which a repeated batch replaces, so that no update comes
twice.  What a job knows between batches are live tables below its checkpoint
(see ``keyflux.streaming.live_table``).
"""

from keyflux.streaming.live_table import LiveTable, read_live_table
from keyflux.streaming.sinks import BatchFolders, latest_updates, read_batches, writer
from keyflux.streaming.counters import start_colour_counter
from keyflux.streaming.favourites import start_choice_parse, start_favourite_counter, start_latest_choice
from keyflux.streaming.tables import start_count_topic_totals, start_hero_table
from keyflux.streaming.printer import start_printer

__all__ = [
    "LiveTable", "read_live_table", "BatchFolders", "latest_updates", "read_batches", "writer",
    "start_colour_counter", "start_choice_parse", "start_favourite_counter", "start_latest_choice",
    "start_count_topic_totals", "start_hero_table", "start_printer",
]
