"""Seed and outline loaders: CSV files written here read back exactly, and reloads replace."""

import os

from hirelake.sources.seeds import (OUTLINE_SCHEMA, POPULATION_SCHEMA, load_boundaries,
                                    load_population_seed, read_outlines_csv, read_seed_csv)


def test_outline_csv_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "outlines.csv")
    # made-up outlines: a value spanning lines, a trailing blank in a name, a truncated value
    with open(path, "w", encoding="utf-8") as f:
        f.write('District,Geometry\n')
        f.write('"North ","POLYGON((0 0, 1 0,\n 1 1, 0 0))"\n')
        f.write('South,"POLYGON((0 0, 1"\n')
    rows = read_outlines_csv(spark, path)
    got = sorted(map(tuple, rows.collect()))
    assert got == [("North ", "POLYGON((0 0, 1 0,\n 1 1, 0 0))"), ("South", "POLYGON((0 0, 1")]
    stored = load_boundaries(rows, os.path.join(scratch_dir, "dim"))
    again = load_boundaries(rows.limit(1), os.path.join(scratch_dir, "dim"))
    assert stored.schema == OUTLINE_SCHEMA
    assert again.count() == 1  # replaced whole, not appended


def test_population_seed_keeps_symbols(spark, scratch_dir):
    path = os.path.join(scratch_dir, "population.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,borough,population,coordinates\n")
        f.write("1,Northfield,1000,\"51°30′N 0°7′W\"\n")
    rows = read_seed_csv(spark, path, POPULATION_SCHEMA)
    stored = load_population_seed(rows, os.path.join(scratch_dir, "pop"))
    assert [tuple(r) for r in stored.collect()] == [(1, "Northfield", 1000, "51°30′N 0°7′W")]
