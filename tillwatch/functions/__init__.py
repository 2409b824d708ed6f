"""Spark SQL expressions shared by the operators, using only built-in functions."""
