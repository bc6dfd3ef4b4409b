"""Whole jobs composed from operators: planning, copy runs, retries and cutover."""
