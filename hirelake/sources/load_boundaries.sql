SELECT District, Geometry FROM borough_outlines
