"""Inputs and outputs: raw tables, current rows, conformed entries, workbooks, sinks."""
