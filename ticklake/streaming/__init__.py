"""Continuous versions of the jobs on Structured Streaming.

Stateless jobs (day tagging, record filing) append through the file sink,
whose commit log makes every output file appear exactly once even when a
query restarts. Jobs that revise earlier results (bars that gain late
trades) keep their groups in the state store and write the groups changed
by each micro-batch to a folder named by batch id; a rerun of the same batch
overwrites its own folder, so the result stays exact after a restart. The
current result is the latest row of each key.
"""
