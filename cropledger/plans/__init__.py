"""Definitions of the interim and published tables, as lazy plans over classified sheets.

These definitions are shared by the batch jobs, the build from workbooks and the streaming jobs.
"""
