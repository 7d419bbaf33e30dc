"""Trainers, model selection and the named jobs built from the operators."""
