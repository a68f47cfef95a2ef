from playlens.cli import main

main()
