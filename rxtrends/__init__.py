"""Prescribing trends from monthly practice-level extracts, on Apache Spark."""
