"""End-to-end jobs that take logs and a model directory: pretraining, training and prediction."""
