"""Compositions of the operators: the batch run, its log and its documents."""
