"""Analysis of recipe tags and how well they match stated customer preferences."""
