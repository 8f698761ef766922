"""Preparation of text and embedding tables for training language models."""
