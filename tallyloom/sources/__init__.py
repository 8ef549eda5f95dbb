"""Readers that turn files, uploads, requests and pasted sheets into DataFrames."""
