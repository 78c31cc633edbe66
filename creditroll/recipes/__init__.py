"""Ad hoc queries on a catalog folder, each showing one kind of operation used in the reports.

Run them to investigate a figure, or copy them as the starting point for a new report.
"""
