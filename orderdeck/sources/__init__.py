"""Inputs and outputs: raw tables, CSV uploads and the stored warehouse."""
