"""Analyses of sites, cohorts and owners that go beyond the standard reports."""
