"""Test suite for starmill."""
