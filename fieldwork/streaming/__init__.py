"""Structured Streaming jobs that keep tables current as rows arrive.

Each job checkpoints its progress and state under a checkpoint folder and writes
every micro-batch to its own ``batch_id=<n>`` folder, overwriting that folder if a
batch is replayed after a failure. Together with the checkpoint this makes a stop
and restart neither lose nor double count rows. Readers of the output combine
the batches (latest batch per key, or a sum of deltas).
"""
