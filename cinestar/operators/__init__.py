"""Generic DataFrame operators: keys, list expansion, lookups, profiles."""
