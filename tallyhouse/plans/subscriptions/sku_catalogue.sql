SELECT * EXCLUDE (cutoff) FROM catalogue_by_cutoff WHERE cutoff = 'infinity'
