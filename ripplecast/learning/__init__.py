"""Data-parallel learners. Rows stay on the executors; only model parameters are exchanged."""
