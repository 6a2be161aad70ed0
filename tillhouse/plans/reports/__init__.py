"""The ten standard business reports and their drill-downs."""
