"""Live feed: tracked messages, raw samples and word counts, in batch and as streams.

The streaming jobs (see ``meridian.streaming.feed``) ingest the message queue
into a checkpointed sink and count words per window of delivery offsets or per
five-minute event-time window; each job here drains the stream and returns the
final table.
"""

from meridian.plans.feed.jobs import *
