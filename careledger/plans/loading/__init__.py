"""Create the warehouse and append delivered files to it."""
