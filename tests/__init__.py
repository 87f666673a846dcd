"""Test suite for the library. All data generated by the tests is synthetic."""
