FROM cutouts WHERE len(pixels) = width * height
