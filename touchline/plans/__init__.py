"""Compositions of operators: the visit mart build, batch jobs and the nightly refresh."""
