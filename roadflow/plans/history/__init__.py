"""Jobs that compact, merge and update the stored history and the segment register."""
