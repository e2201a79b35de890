"""Distributed training, tuning and inference for the convolutional classifier."""
