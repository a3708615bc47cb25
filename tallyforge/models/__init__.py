"""Regression, feature selection and classification, designed to minimise passes over the data."""
